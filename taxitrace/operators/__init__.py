"""DataFrame-to-DataFrame operators: points, trips, fleet roll-ups, wire parsing,
enrichment, polylines and data-quality diagnostics."""
