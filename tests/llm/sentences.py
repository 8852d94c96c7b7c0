"""Handwritten test sentences with person names annotated in brackets. All people are fictional."""

ANNOTATED_SENTENCES = """
The patient, [Ahmed Hassan], was born in 1974 and has no known allergies.
From: [Priya Raman]
[Tobias Lindqvist] has been promoted to head of the Nordic sales region.
We are waiting for a signature from [Ngozi Okonkwo] before the funds are released.
Yesterday [Marcus Whitfield] drove the van back to the depot in Leeds.
The minutes were taken by [Henrietta Blum].
Could you forward the contract to [Xavier Delacroix] by Friday?
"It was a difficult season," said [Bronwyn Pritchard], who coaches the under-twelves.
The flat on the second floor is rented to [Kateryna Bondarenko] until June.
Hi [Tom], the parcel arrived this morning.
Police are looking for [Dwayne Kessler], 34, who was last seen near the harbour.
[Sarah] left her keys at the front desk.
Thanks to [Lucia Ferraro] and [Benedikt Albrecht] for reading an early draft.
The account holder is [Rajesh Venkataraman].
Ms. [Thackeray] will see you now.
A letter from [Gwendolyn Marsh] was read out at the funeral.
Our new neighbour [Ismail] keeps bees.
The award went to [Soo-jin Hwang] for a study of coastal erosion.
[Patrick O'Donnell] scored twice in the second half.
Best regards, [Annika Sorensen]
I spoke to [David] about the leak and he will send someone round.
The claim was filed on behalf of [Esperanza Villalobos] in March.
Professor [Abernathy] retired after forty years of teaching.
Room 12 is booked under [Fiona Gallagher].
According to [Mustafa Demirci], the engine had been serviced a week earlier.
[Chidi Anozie] and [Beatriz Quintero] will share the night shift.
Please ask [Emily] whether the invoice has been paid.
The report names [Leopold Wexler] as the sole beneficiary.
My name is [Tamsin Holloway] and I am writing about my late father's estate.
Emergency contact: [Giorgos Papadakis]
The bakery was founded by [Odette Marchand] in a converted garage.
When [Jamal Robinson] got home, the door was already open.
[Anneliese van Dijk] translated the novel into Dutch.
The defendant, [Clifford Bynum], pleaded not guilty.
She married [Takeshi Morimoto] two years after they met.
Tickets for [Wanjiru Kamau] are at the box office.
[Robert J. Ashworth] signed the lease on Tuesday.
It was [Magdalena Wrobel] who first noticed the error.
Dear [Philippa], thank you for the lovely flowers.
The X-ray was reviewed by Dr. [Suresh Nair] on the same day.
[Kevin] and [Laura] are bringing the salad.
Lead guitar is played by [Dexter Malone] on all tracks.
I have copied [Zainab Qureshi] on this message.
The witness [Alejandro Fuentes] described a tall man in a grey coat.
[Ludmila Sokolova]'s passport expires next spring.
Prepared by [Graham Tennant] for the board.
Is [Michael Brandt] still in charge of the warehouse?
After lunch, [Thandiwe Dlamini] presented the quarterly figures.
The dog belongs to Mrs. [Pettigrew] next door.
Cc: [Florian Oberhauser]
[Minh Pham] finished the marathon in under three hours.
Our guide, [Rustam], knew every path on the mountain.
The committee elected [Caroline Featherstone] as treasurer.
A cheque payable to [Eamon Fitzgerald] was found in the drawer.
Nobody has heard from [Svetlana] since the storm.
[Hamid Rezaei] owns the garage on Station Road.
The essay by [Imogen Clarke] won first prize at Durham University.
We regret that [Walter Osgood] passed away on Sunday.
Invoices should be addressed to [Noor Siddiqui] in the Finance Department.
[Jean-Luc Fontaine] flew from Lyon to Montreal last week.
Dear Customer, your order has been shipped.
If the problem persists, please contact Support.
The book has the ISBN 9780306406157 and is out of print.
See ISBN 978-3-16-148410-0 for the second edition.
The event was logged at 1700000000000 by the scheduler.
It expired at 1699564800123 and was removed.
The conference takes place in San Diego every October.
Flights to New Orleans were cancelled because of the hurricane.
Read our Privacy Policy before you continue.
The World Health Organization published new guidance on Monday.
Machine Learning is offered in the spring term.
She works for a subsidiary of Northwind Systems.
Turn left on Baker Street and walk to the river.
Open the Control Panel and choose Network Settings.
The Supreme Court will hear the case in January.
Microsoft Excel cannot open this file.
They climbed Mount Kilimanjaro without a guide.
The Annual Report is available on our website.
Hello World is the first program that most people write.
Prices rose sharply across South America.
The train to Glasgow leaves from platform four.
He studied at Harvard University and then in Paris.
Happy New Year to all our readers!
The Pacific Ocean covers a third of the planet.
Subject: Meeting Notes
This work is licensed under the GNU General Public License.
Contact Human Resources if your address changes.
The United Nations has its headquarters in New York.
Amazon Web Services had an outage this morning.
Chapter Three explains how the engine works.
The Roman Empire lasted for centuries.
We stayed at the Riverside Hotel near Central Station.
Bananas are rich in potassium.
Thunderstorms are expected on Saturday afternoon.
The Bank of England kept interest rates unchanged.
Click Next to install the update.
Dear Team, the office is closed on Friday.
The Eiffel Tower was built for an exhibition.
Our Terms and Conditions have changed.
Python is easier to learn than Java.
The ferry crosses Lake Geneva twice a day.
Frequently Asked Questions
The European Union agreed on a new trade deal with Japan.
Water boils at a lower temperature in the mountains.
The Chief Executive Officer did not comment.
Golden Gate Park is busiest in summer.
Reservations can be made by phone or online.
Version 2.4 fixes a crash in the Settings menu.
The Red Cross sent tents and blankets.
Customer Service is open from nine to five.
""".strip().splitlines()

EXTRA_ANNOTATED_SENTENCES = """
The keys were handed over to [Bartholomew Quigley] at noon.
[Anjali Deshpande] runs the pharmacy on the corner.
We hereby certify that [Lorenzo Tagliaferri] has completed the course.
If you see [Hannah], tell her the meeting has moved.
The prize money was shared by [Oksana Hrytsenko] and [Femi Balogun].
Mr. [Ravenscroft] has not paid his rent since April.
Interview with [Signe Mortensen], marine biologist
To: [Gideon Falk]
The lorry was driven by [Radoslav Iliev], who was unhurt.
[Winifred Aldous], 88, has lived in the village all her life.
I am afraid [Peter] is on holiday this week.
Her surgeon, [Farid Mansouri], expects a full recovery.
This painting was donated by the family of [Cornelius Haas].
Did [Yolanda Escobar] ever get back to you?
[Tariq Mahmood] replaced [Declan Byrne] at half time.
The reservation is in the name of [Keiko Fujimori].
Kind regards, [Solveig]
Payment was received from [Ignatius Mbeki] on the third.
Officer [Kowalczyk] took a statement at the scene.
The children were collected by their aunt [Rosalind].
[Benoit Lemaire] will chair the afternoon session.
A man calling himself [Victor Strand] rang twice.
The thesis was supervised by [Hye-won Baek].
Hello [Maria], are we still on for tonight?
Our records show that [Desmond Achterberg] moved out in 2019.
[Nasrin Hosseini] said the delay was unacceptable.
The horse is owned and trained by [Lachlan McAllister].
Shipping address of [Paloma Aguirre] could not be verified.
Both [Edwin Tang] and his wife tested negative.
The poem is dedicated to [Marguerite Osei].
Ask [Jessica] for the spare key.
The suspect was identified as [Terrence Pickett] of Springfield.
[Ottavia Benedetti]'s application is still pending.
Yesterday I had lunch with [Sven Hallberg].
The locker belongs to [Amara Nwosu].
Judge [Whitcombe] adjourned the hearing.
Next of kin: [Bernadette Roche]
[Kwabena Asante] joined the firm as an apprentice.
The photographs were taken by [Ilse Brinkmann] in Namibia.
We welcome [Raul Montenegro] to the board.
Nurse [Adaeze] changed the dressing at eight.
The loan was guaranteed by [Stanislaw Gorski].
"Not again," muttered [Phoebe Larkin].
An apology was sent to [Haruto Ishikawa] the following day.
[Susan B. Whitaker] is listed as the co-owner.
Why did [Carlos] leave so early?
The vote of thanks was given by [Muriel Ponsonby].
Student [Abdirahman Warsame] was absent on Monday.
Her will leaves the house to [Jasper Thorne].
The translation is by [Maarten de Wit].
Congratulations to [Leticia Barbosa] on her promotion!
[Eleanor Vance] lives at the end of the lane.
Everyone agreed that [Nikhil Bhatt] should be captain.
The complaint concerns a driver named [Gustav].
Seat 14C is assigned to [Renata Dvorakova].
The museum is closed on Mondays in winter.
Traffic on Oxford Street was heavier than usual.
The Danube flows through ten countries.
Select Advanced Options from the list.
Our office in Kuala Lumpur opens at eight.
The National Gallery has bought two new paintings.
Dear Valued Customer, your subscription ends soon.
Please contact Billing about the refund.
Quarterly profits at Toyota beat expectations.
The hikers were rescued from Black Mountain on Sunday.
Getting Started
Data Science is a popular degree at the moment.
The Second World War ended in 1945.
He was treated at Mercy Hospital and sent home.
Visit Portugal in the spring to avoid the crowds.
Google Chrome uses a lot of memory.
The Labour Party lost the election.
Tomatoes need plenty of sun.
Sales in North Africa doubled last year.
The Board of Directors meets twice a year.
Subject: Travel Insurance
A storm is moving up the Atlantic Coast.
The Olympic Stadium holds eighty thousand people.
Unfortunately the parcel was lost in transit.
She flew with Singapore Airlines via Dubai.
Your ticket was created at 1655512345678 and closed a day later.
The paperback is ISBN 9781402894626.
The Clean Air Act was passed decades ago.
All Rights Reserved.
Christmas Day falls on a Thursday this year.
They moved from Texas to South Dakota.
Artificial Intelligence is the theme of this issue.
The Royal Society awarded three medals.
Install Docker before running the tests.
Rainfall was below average in August.
The Department of Energy declined to comment.
Welcome to Sunset Beach!
Social Security payments will rise next month.
The University of Michigan is in Ann Arbor.
Hi All, the printer is working again.
The World Cup final was watched by millions.
Our Service Team will call you back.
Trains to Central Park run every five minutes.
The Financial Times reported the merger first.
Elephants can live for seventy years.
""".strip().splitlines()
