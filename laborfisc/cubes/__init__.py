"""Statistical cube management: metadata catalog, requests and downloaded data."""
