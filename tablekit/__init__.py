"""tablekit: analytics jobs for tables and streams, written on Spark DataFrames.

The package is organised by what a module does:

* ``sources``   - reading and writing files, databases, document stores and brokers;
* ``functions`` - column expressions (tokens, addresses, dates, JSON, arithmetic);
* ``operators`` - table-to-table steps (cleaning, joins, aggregates, ML, graphs);
* ``streaming`` - stream sources, event-time windows and restartable sinks;
* ``plans``     - the named reports and jobs built from the pieces above;
* ``cli``       - a command-line runner for those jobs.

Every public function returns a lazy ``DataFrame`` or ``Column``; nothing collects a
table to the driver.
"""

__version__ = "0.1.0"
