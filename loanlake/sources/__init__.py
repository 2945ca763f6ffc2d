"""Where lines come from: landed line tables, landed text, release archives and quarter ranges."""
