"""Domain-independent DataFrame operators. None requires a group to fit in a single task."""
