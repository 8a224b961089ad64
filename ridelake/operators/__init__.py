"""DataFrame operators: layer transforms, report measures, breakdowns, quality and analytics."""
