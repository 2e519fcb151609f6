"""Table-level operators: typing, signing, calendar, views, selection, measures, reports and quality."""
