"""Reports for programme managers on progress, inequality, score distributions and sampling."""
