"""Jobs for ad response data: impressions and purchases."""
