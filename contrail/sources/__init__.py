"""Reading and writing data: table folders, CSV deliveries, CSV export, the table store."""
