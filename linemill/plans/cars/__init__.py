"""Jobs for car specification data: horsepower, fuel economy and price."""
