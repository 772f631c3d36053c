"""Store maintenance: corrections, repairs and audits."""
