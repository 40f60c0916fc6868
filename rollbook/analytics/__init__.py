"""Regional and school-level analytics beyond the standard report."""
