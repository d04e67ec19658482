"""Data quality audits of the dumps and of the records dropped during a load."""
