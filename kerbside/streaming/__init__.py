"""Continuous jobs: tables kept current as readings or files arrive, with durable state.

Every job writes its outputs keyed by a batch (or week) id and overwrites that key when a
batch is replayed, so a stop and restart neither loses nor double counts readings.
"""
