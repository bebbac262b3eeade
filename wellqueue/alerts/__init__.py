"""Daily alert rules as DataFrame transforms: snapshots, well context, alert families, routing and layouts."""
