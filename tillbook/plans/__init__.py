"""The daily batch pipeline: storage layout, its three stages, and resumable orchestration."""
