"""Database query log analysis: recent activity, benchmark results, query costs and slow queries."""
