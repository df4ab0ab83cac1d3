"""DataFrame-to-DataFrame jobs: routing, parsing, tables, bookings, reports and audits."""
