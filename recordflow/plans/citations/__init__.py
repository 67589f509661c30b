"""The citation graph and derived metrics for works, authors, funders and journals."""
