"""Runnable queries and jobs.  Every public function here takes a session and
the folder holding the tables as its first two arguments and returns a
DataFrame; jobs that maintain tables write committed versions under the
session's ``spark.checkpoint.dir`` and return what they wrote."""
