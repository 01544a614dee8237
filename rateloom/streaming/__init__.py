"""Structured Streaming: checkpointed ingestion of landing files
(``ingest``), latest-wins state over raw rows with a compactable change log
(``latest``), and the refresh that follows each load (``refresh``)."""
