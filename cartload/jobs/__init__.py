"""Batch jobs that write datasets. Each overwrites its previous output, so reruns are idempotent."""
