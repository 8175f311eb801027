"""Jobs by source table.  Each module holds the table's transforms (DataFrame in,
DataFrame out), the job entry points that read a data folder, and, where a job's
result can be stated in SQL, a reference query used by the tests."""
