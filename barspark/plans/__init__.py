"""End-to-end jobs: history answers, bar stores, quotes and checks."""
