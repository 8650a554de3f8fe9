SELECT bike_status.*, domain FROM bike_status JOIN snapshots USING (snapshot_id)
