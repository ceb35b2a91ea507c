"""Data quality audits of the feeds, topics and stored records."""
