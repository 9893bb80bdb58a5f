"""Structured Streaming jobs over message envelopes (see ``tidepool.sources.topic``)."""
