"""Query plans: each public function builds one lazy DataFrame.

Functions named ``*_at`` take a Spark session and the folder holding the
tables and apply the documented defaults; the others take DataFrames.
"""
