"""Named reports and jobs. Each job is a function of ``(spark, folder)`` that reads the
tables it needs from ``folder`` and returns a lazy ``DataFrame``; the composable
step it is built from takes DataFrames and is exported beside it. Where SQL can state
the answer, the module holds it as a constant named after the job, for tests."""
