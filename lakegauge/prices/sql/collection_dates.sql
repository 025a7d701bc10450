SELECT collected_on FROM prices
