"""Jobs that export tables as text and ingest text dumps from other trackers."""
