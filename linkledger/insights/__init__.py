"""Additional analyses of credited sales and link traffic for planning landing pages and deals."""
