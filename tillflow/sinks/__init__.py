"""Writers: headed CSV report directories and JDBC tables."""
