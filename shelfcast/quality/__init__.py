"""Data quality tests and audits. Rules are declarative and evaluated in one scan per table."""
