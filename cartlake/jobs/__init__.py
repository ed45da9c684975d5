"""Batch jobs that write tables: the raw-to-gold build, loads with quarantine and order updates."""
