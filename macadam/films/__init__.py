"""Film ratings: cleaning, rankings, genre audiences and recommendations."""
