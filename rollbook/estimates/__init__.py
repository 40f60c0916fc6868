"""Approximate queries based on sketches and samples, for cases where exact computation is too expensive."""
