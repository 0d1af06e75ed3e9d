-- Pledges without a creator.
SELECT pledge_id, creator_id FROM pledges ANTI JOIN creators USING (creator_id)
