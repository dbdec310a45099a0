"""Data-quality audits and business reports over staged transactions and facts."""
