"""Incremental versions of the publish step and of both questions over arriving line files."""
