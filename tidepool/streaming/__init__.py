"""Structured Streaming support: the payment parser shared with batch jobs, run-to-drain helpers,
micro-batch tables that stay correct across replays, and per-batch callbacks."""
