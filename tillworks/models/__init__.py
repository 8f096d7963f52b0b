"""Models trained on the shop's historical data. Each trains only on the rows passed to it as history."""
