"""Continuous routing of a tracking log that arrives as files, with checkpointed progress and state."""
