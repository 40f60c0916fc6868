"""Data quality audits of incoming data, its defects and its sources."""
