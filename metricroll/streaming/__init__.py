"""Structured Streaming implementations of counts, delivery, catalogue, alerts and delivery state."""
