"""Order log cleaning, data-quality audits and point-in-time snapshots."""
