"""Data quality audits for the report: missed attribution, double counting and distorting traffic."""
