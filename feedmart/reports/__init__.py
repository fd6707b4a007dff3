"""Read-only reports on sales, stock, prices and lots. Each runs against a warehouse or a directory of tables."""
