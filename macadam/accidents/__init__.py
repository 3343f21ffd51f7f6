"""ETL and analyses for the four related tables of the French road accident dataset."""
