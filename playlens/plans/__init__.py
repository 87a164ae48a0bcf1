"""The named jobs.  Each is a function of (spark, data_dir) that reads the
input tables of one data folder and returns a DataFrame; most have a DuckDB
reference query beside them (a constant ending in _SQL) that states the same
result over the same tables, used by the test-suite."""
