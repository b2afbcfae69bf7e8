"""Structured Streaming jobs that keep the cleaned feeds and the sales fact current as raw
order rows arrive, late revisions and late lines included."""
