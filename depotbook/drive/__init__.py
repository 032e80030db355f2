"""Jobs that read spreadsheets from the shared drive and export their results as spreadsheets."""
