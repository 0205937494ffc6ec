"""Reading and writing the warehouse's tables: landed API pages, extract runs,
monthly result snapshots, CSV exports, published star tables and JDBC copies."""
