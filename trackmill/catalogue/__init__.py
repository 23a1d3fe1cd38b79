"""The cleaned catalogue: valid tracks, link tables and the silver rows that marts are built on."""
