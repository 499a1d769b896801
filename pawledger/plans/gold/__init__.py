"""Gold layer: reports derived from silver for dashboards and applications."""
