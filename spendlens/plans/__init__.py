"""Idempotent multi-step pipelines that read inputs and maintain or overwrite stored tables."""
