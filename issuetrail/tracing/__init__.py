"""Individual refresh steps, for tracing how a stored row was derived."""
