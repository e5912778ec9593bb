"""Jobs over individual events and the summaries (a call or a nursing round) that group them."""
