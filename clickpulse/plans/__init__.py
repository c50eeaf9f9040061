"""Multi-step jobs: the daily refresh, archive upkeep, run logs, generation."""
