"""Complete jobs.  Each public function takes (spark, data_dir), reads the
tables it needs from ``data_dir`` and returns its result DataFrame."""
