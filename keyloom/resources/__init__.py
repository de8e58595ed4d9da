"""Jobs for a health-record server that stores every version of its deeply nested resources."""
