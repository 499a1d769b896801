"""Incremental jobs built on Structured Streaming.

Each job processes the data that has arrived since its last run and then stops, so it can be scheduled at
any interval. No watermarks are used: data can arrive months late and must never be dropped.
"""
