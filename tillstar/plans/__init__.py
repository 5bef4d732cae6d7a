"""Jobs: cleaning and conforming, the warehouse build, and the queries."""
