"""Property sales: data cleaning and price per square metre by location and month."""
