"""DataFrame-to-DataFrame building blocks: keys, star schema, marts, panels, insights, reports, ETA model."""
