"""Collection jobs that load raw API responses into archives, feature tables and topics."""
