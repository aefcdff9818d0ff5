"""Report jobs over a warehouse snapshot folder.

Each public function takes a Spark session and the folder holding the
snapshot's tables and returns a DataFrame; jobs that write also take the
folders they write to.
"""
