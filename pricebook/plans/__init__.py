"""Reports, end-to-end feed jobs and feed audits built from the operators."""
