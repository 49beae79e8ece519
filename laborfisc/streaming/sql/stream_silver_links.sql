SELECT * FROM ${silver_links}
